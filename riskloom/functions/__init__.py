"""Row-level column expressions that compute one output value per input row."""
