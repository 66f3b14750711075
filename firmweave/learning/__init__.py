"""Machine learning jobs that fit matchers, classifiers and weights.

Jobs that accept ``output_dir`` write the fitted ``model`` there, plus ``quality`` metrics if they can be evaluated.
"""
