"""Domain-agnostic DataFrame operators for linking, voting, ranking and matching."""
