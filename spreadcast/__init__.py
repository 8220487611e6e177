"""spreadcast: measure and forecast how posts spread by resharing, on Spark.

The library turns raw search results (statuses), archived growth curves and
capture logs into per-cascade growth curves, fits linear, quadratic and
Poisson growth models for every cascade at once, and scores them on a
time-based holdout.  Everything runs as DataFrame plans: no rows are
collected to the driver and no cascade is ever processed as one in-memory
group.
"""

__all__ = ["runtime", "schemas"]
