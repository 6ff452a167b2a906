"""Column-level building blocks: exact rounded ratios, calendar periods, text classes."""
