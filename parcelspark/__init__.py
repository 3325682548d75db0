"""parcelspark: parcel delivery analytics on Apache Spark.

DataFrame operators that clean purchase history, flatten nested route and
package documents and landed feed responses, enrich shipments with
geography, weather, news and traffic, compute carrier, cost, route and sales
metrics, raise threshold findings, and train, explain and apply a
late-delivery model over tables or streams.
"""

__version__ = "0.1.0"
