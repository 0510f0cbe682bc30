"""encore: music-listening change feeds turned into an analysis-ready star schema on Spark.

Layers, each a plain DataFrame -> DataFrame step:

* bronze  - raw feed rows landed from two CSV sources per entity (``encore.sources``)
* silver  - cleaned and enriched rows under named quality rules (``encore.plans.silver``)
* gold    - type 2 history and type 1 current tables built from change logs
            (``encore.operators.history``, ``encore.plans.gold``)
* wide    - the listening fact joined to its dimensions (``encore.plans.wide``)

Reports, audits, models and streaming jobs build on those layers.
"""

__all__ = ["session"]
