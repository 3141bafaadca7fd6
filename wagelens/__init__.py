"""wagelens: regional wage analytics on Spark.

The library turns landed job-portal result pages and official wage releases
into offer tables, cleaned official wage tables and pay-gap reports.  Every
operator is a DataFrame transformation; jobs that read the stored tables take
the folder holding them as an argument.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's task code with each task.

    The decoders that run inside Python workers are pickled by value, so a
    cluster runs them even where the package is not installed on executors.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
