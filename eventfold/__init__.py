"""eventfold: keyed event-log processing on Spark.

Routes and validates raw events, folds changelogs into current state, joins each
event to the state that held when it arrived, tracks ordered queues and cell
occupancy, rebuilds lifecycles and movement paths, expands active periods into
heartbeats and publishes change feeds and dead letters -- as DataFrame jobs that stay
parallel when one key holds a large share of the data.
"""

__version__ = "0.1.0"
