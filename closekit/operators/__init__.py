"""DataFrame → DataFrame operators of the close.

Filters and projections are narrow (no shuffle). The aggregations
(third-party residual, YTD to monthly movements, differences) each shuffle
once on their keys with map-side partial aggregation. Dimension joins
broadcast the dimension after a bounded row count proves it small.
"""
