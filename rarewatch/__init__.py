"""rarewatch: rare-event (card fraud) modelling on Spark DataFrames.

The package cleans labelled transactions, splits them reproducibly, trains a
class-balanced random forest, picks a decision threshold on
validation data, scores new rows (in batch or as a stream) and reports
confusion counts, ROC and precision-recall measures and feature importance as
DataFrames.

Layout:

* ``functions`` - column expressions (parsing, hashing, rates, formatting).
* ``sources``   - table, CSV and model storage, and the working folder.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end jobs and reports composed from the operators,
  each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming scoring and alert counting.
"""

__version__ = "0.1.0"
