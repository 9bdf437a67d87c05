"""eventmart: PySpark pipeline and reports for an audio streaming service's activity events.

Broker topics (listens, page views, sign-in attempts) are parsed and
streamed into a day-partitioned Parquet stage, loaded a day at a time into
``t_date``-partitioned core tables, and reported as marts, SQL views and
account, session, quality and discovery reports. See the README.
"""

from eventmart.topics import AUTHS, LISTENS, PAGE_VIEWS, TOPICS, Topic

__version__ = "0.1.0"

__all__ = ["AUTHS", "LISTENS", "PAGE_VIEWS", "TOPICS", "Topic", "__version__"]
