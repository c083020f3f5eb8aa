"""orderloom: order-fulfilment event analytics on Apache Spark.

Assembles order lifecycles from milestone logs, enriches them with rosters,
skills and repeating shift calendars, and computes the warehouse KPIs (cycle
time, on-time rate, workload, state shares, queue depth, work in process) as
lazy DataFrame plans that scale out across a cluster.
"""

__version__ = "0.1.0"
