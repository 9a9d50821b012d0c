"""variantlab: analysis of many cashback A/B/n experiments at once on Spark.

Every operator takes DataFrames keyed by ``experiment_id`` (or by upload
``path``) and returns a DataFrame; nothing collects observations to the
Spark driver.  ``variantlab.jobs`` wires the operators to the stored tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
