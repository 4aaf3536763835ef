"""jobtally: an hourly job-advertising fact table built and kept current on Spark.

The library reads a job board's interaction log (clicks, conversions and
applications keyed by version-1 UUIDs), decodes each event's time from its
UUID, aggregates a funnel per job, publisher, campaign, group and hour,
attaches the posting company and loads the result in batch, incrementally
or with Structured Streaming. Everything runs as DataFrame plans that
Catalyst optimises; no Python runs per row on the hot path.
"""

__version__ = "0.1.0"
