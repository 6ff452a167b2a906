"""bedflow: Spark-native analytics for hospital bed occupancy and patient outcomes.

Raw facility reports are submitted many times a day, revised and soft-deleted.
This package turns them into one clean table (latest live report per facility
and update day) and computes the occupancy, mortality, anomaly and data-quality
analyses on top of it, using only DataFrame / SQL expressions so that Catalyst
plans every job.

Layout:
  sources    -- declared table schemas, typed readers and atomic writers
  functions  -- Column-level helpers: exact rounded ratios, periods, text classes
  operators  -- reusable DataFrame operators: cleaning, grouped sums, windows, joins
  plans      -- the analyses, profiles and jobs, each a function of DataFrames
  streaming  -- Structured Streaming versions of the cleaning and alert jobs
"""

__version__ = "0.1.0"
