"""Fuse company data from multiple noisy sources into one scored record per company."""
