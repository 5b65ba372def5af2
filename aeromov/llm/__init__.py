"""Training-data preparation for language models, as Spark jobs.

Each module holds one operator over a documents or pages table: exact and near
duplicate removal, repeated-passage removal, benchmark decontamination, URL
rules, toxicity scores, web archives, main-text extraction, token counts and
byte-level BPE. ``jobs`` has one function per operator taking
``(spark, folder)``.

The per-batch functions run in Python workers. They are shipped by value, so
the workers need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
