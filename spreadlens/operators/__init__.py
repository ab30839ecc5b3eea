"""DataFrame -> DataFrame operators.  None of them creates a session or
collects rows; thresholds are keyword arguments with the analyses' defaults."""
