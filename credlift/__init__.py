"""credlift: causal and risk analytics for consumer credit panels on Apache Spark.

Every operator takes DataFrames and returns a lazy DataFrame, so Catalyst plans the
whole job.  Families:

* ``sources``    - declared schemas, validated ingestion, versioned table store
* ``functions``  - column expressions: label folding, keyed random draws, distributions
* ``operators``  - panel preparation, effect estimation, difference-in-differences,
                   experiment design and sequential tests, fairness, sensitivity,
                   survival, drift and policy
* ``plans``      - end-to-end jobs over a folder of tables, one per report
* ``streaming``  - Structured Streaming jobs for observations, drift and decisions
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value inside UDFs.

    Python workers then need no installed copy of the package: a job launched from a
    checkout runs its Arrow UDFs on any executor.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
