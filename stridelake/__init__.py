"""stridelake: a Spark-native store and analytics engine for endurance-training logs.

Activities and laps land as paged listings from a training service and as
watch exports. The library turns them into typed, deduplicated tables, parses
training plans out of activity titles, derives pace, pace-zone and weekly
volume metrics, answers dashboard and trend queries, and clusters sessions by
their text and numeric features, for many athletes at once.

Every job is a DataFrame plan: reads are declared-schema scans that Catalyst
can prune and push filters into, aggregations are map-side combined, and
work that would put one athlete's whole history in one task goes through the
skew-safe ordered scan in :mod:`stridelake.operators.ordered`.
"""

__version__ = "0.1.0"
