"""feedloom: turn feeds of social-media posts into typed tables with Spark.

Raw JSON messages come from a message topic (or a Parquet dump of one) or
from landed feed files. Jobs select posts by track terms or by a repeatable
sample, parse and flatten them into author, place, hashtag, engagement and
language columns, filter by language, and write the result to a topic, to
Parquet folders or to the console. Transformations are built-in DataFrame
expressions only, so the same code runs as a batch job or under Structured
Streaming.
"""

__version__ = "0.1.0"
