"""Multi-step jobs with side effects."""
