"""strideline: walking/jumping activity recognition on three-axis accelerometer
recordings, written as Spark DataFrame jobs.

The library reads corpus recordings and uploaded CSV lines, cleans and filters the
signals, cuts them into fixed-length windows, computes statistical features, trains
and evaluates a logistic classifier, and labels new recordings, for any number of
recordings at once.

Subpackages:

* ``sources``   readers and writers: corpus files, uploads, model table, layers.
* ``functions`` column expressions: names and labels, header aliases, CSV fields,
  feature lists, per-record normalisation.
* ``operators`` DataFrame -> DataFrame operators: ordered-series operators, the
  high-pass filter, windows, features, splits, scaler, model and metrics.
* ``plans``     end-to-end jobs and report queries over the stored tables.
* ``streaming`` Structured Streaming versions of ingest and classification.
"""

__version__ = "0.1.0"
