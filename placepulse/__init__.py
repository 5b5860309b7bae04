"""placepulse: crowd-reported congestion analytics on Spark.

People report how crowded a place is and other people vote agree or disagree on
those reports.  This package turns the raw tables into reporter trust scores,
threshold sweeps, geofenced congestion summaries enriched with weather, report
tables and exports.  Every operator is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function so that Catalyst plans the whole job.
"""

__all__ = ["schemas"]
