"""The workload's jobs: cleaning, star schemas, reports, dashboard, profiling, statistics, quality."""
