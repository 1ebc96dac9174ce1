"""modelyard: Spark-native data work around predictive models.

Profiling wide tables, screening features by AUC / information value / statistical
tests, tracking stability and drift over time, encoding and splitting training
data, evaluating predictions and ensembles, preparing image tables and running
MLlib training workflows.  Every operator takes and returns Spark DataFrames and
runs its work on the cluster; only bounded metadata (bin edges, level lists,
model summaries) ever reaches the Spark driver.
"""

__version__ = "0.1.0"
