"""Data quality: declarative checks, a results log that feeds the quality gate and scorecard, and raw data profiling."""
