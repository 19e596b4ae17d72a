"""A/A and A/B tests: design, validity checks, outcomes and readouts."""
