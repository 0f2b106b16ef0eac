"""kpiforge: an operational KPI mart on Apache Spark.

Raw job, communication, incident, automation, alert-rule, API-request and
feedback feeds go in; a contract-checked star schema, data-quality scores,
governed daily KPIs, robust anomaly flags, ranked root-cause drivers,
explanations and alert-rule matches come out.  Every operator is a function
from DataFrames to a DataFrame, so Catalyst plans the whole chain.
"""

from kpiforge.session import build_session

__all__ = ["build_session"]
