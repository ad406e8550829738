"""Profile, repair and export messy book, user and trip tables with Apache Spark.

Each layer depends only on the layers listed before it:

``functions``  column expressions: text repair, places, numbers, ISBNs, CSV text
``sources``    readers, writers and persisted tables, addressed by URI
``operators``  dataset-agnostic DataFrame operators
``plans``      transformations and reports for each dataset
``models``     estimators trained on the tables
``jobs``       batch jobs that read from and write to URIs
``streaming``  jobs that incrementally update a table as files arrive
``queries``    named queries that run the layers above on a directory of raw tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package by value with each task, so executors only need third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
