"""Per-key growth models fitted from grouped sufficient statistics.

MLlib fits one model per call; fitting one model per cascade with a driver
loop does not scale to millions of cascades.  With one or two features each
fit reduces to sums that Spark aggregates map-side, so every cascade is
fitted in the same job.  ``key=None`` fits one model over all rows.
"""

# Penalty and elastic-net mixing shared by the growth models.
REG_PARAM = 0.3
ELASTIC_NET_MIX = 0.8
MAX_ITER = 10
TOLERANCE = 1e-6
