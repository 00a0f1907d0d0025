"""martkit: declarative star-schema loading on Apache Spark.

The library stages source tables through field maps, detects changes by a
business key and a change hash, assigns surrogate ids, and applies one of six
slowly-changing-dimension policies.  Every operator is a pure function from
DataFrames to DataFrames; only the sinks and the streaming loader touch
storage, so Catalyst plans each load as one job.
"""

from martkit.spec import Field, LoadResult, Roles, SourceSpec, TargetSpec

__all__ = ["Field", "LoadResult", "Roles", "SourceSpec", "TargetSpec"]
