"""Multi-step plans built from operators and sources: lookups, answers and table maintenance."""
