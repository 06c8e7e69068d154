"""Declared schemas of the source tables and of the tables the jobs write.

Reads never infer a schema: every source is read with one of these types.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType,
                               DateType)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


USER_DATA = _struct(("user_id", LongType()), ("gender", IntegerType()), ("age", IntegerType()),
                    ("country", StringType()), ("city", StringType()),
                    ("exp_group", IntegerType()), ("os", StringType()), ("source", StringType()))

POST_TEXT = _struct(("post_id", LongType()), ("text", StringType()), ("topic", StringType()))

POST_VECTORS = _struct(("post_id", LongType()), ("embedding", ArrayType(FloatType())))

FEED_DATA = _struct(("event_id", LongType()), ("timestamp", TimestampNTZType()),
                    ("user_id", LongType()), ("post_id", LongType()),
                    ("action", StringType()), ("target", IntegerType()))

REC_REQUESTS = _struct(("request_id", LongType()), ("user_id", LongType()),
                       ("request_time", TimestampNTZType()), ("max_posts", IntegerType()))

CLEAN_FEED = StructType(FEED_DATA.fields + [StructField("event_date", DateType(), True)])

REJECTED_FEED = StructType(FEED_DATA.fields + [StructField("reason", StringType(), True)])

SOURCE_TABLES = {
    "user_data": USER_DATA,
    "post_text": POST_TEXT,
    "post_vectors": POST_VECTORS,
    "feed_data": FEED_DATA,
    "rec_requests": REC_REQUESTS,
}

EMBEDDING_COLUMNS = [f"bert_embedding_{i}" for i in range(10)]

__all__ = ["USER_DATA", "POST_TEXT", "POST_VECTORS", "FEED_DATA", "REC_REQUESTS", "CLEAN_FEED",
           "REJECTED_FEED", "SOURCE_TABLES", "EMBEDDING_COLUMNS", "BooleanType", "DoubleType"]
# Elements of a post vector.
VECTOR_SIZE = 32
