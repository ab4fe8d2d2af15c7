"""Fixed schemas of the tables the jobs read and write.

Schemas are never inferred: transcripts are parsed with ``TRANSCRIPT_SCHEMA`` and the
stream sources are declared with the table schemas below.
"""

from pyspark.sql import types as T

# One timed piece of a transcript, in the order the recognizer emits its fields.
SEGMENT_FIELDS = [
    ("id", T.IntegerType()),
    ("seek", T.IntegerType()),
    ("start", T.DoubleType()),
    ("end", T.DoubleType()),
    ("text", T.StringType()),
    ("tokens", T.ArrayType(T.IntegerType())),
    ("temperature", T.DoubleType()),
    ("avg_logprob", T.DoubleType()),
    ("compression_ratio", T.DoubleType()),
    ("no_speech_prob", T.DoubleType()),
]
SEGMENT_NAMES = [name for name, _ in SEGMENT_FIELDS]

SEGMENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SEGMENT_FIELDS])

# A recognizer's result for one channel: whole text, timed segments, detected language.
TRANSCRIPT_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType(), True),
        T.StructField("segments", T.ArrayType(SEGMENT_SCHEMA), True),
        T.StructField("language", T.StringType(), True),
    ]
)

# Whole-file listing of audio, as Spark's binaryFile source gives it.
AUDIO_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Stored transcripts ("bronze"): one row per file per transcription run.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("transcription", T.ArrayType(T.StringType()), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("transcribed_at", T.TimestampType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SIDES = ("left", "right")


def transcript_schema(fields=None) -> T.StructType:
    """The transcript schema with only the given segment fields (all when None), in schema order."""
    if fields is None:
        return TRANSCRIPT_SCHEMA
    wanted = set(fields)
    segment = T.StructType([T.StructField(n, t, True) for n, t in SEGMENT_FIELDS if n in wanted])
    return T.StructType(
        [
            T.StructField("text", T.StringType(), True),
            T.StructField("segments", T.ArrayType(segment), True),
            T.StructField("language", T.StringType(), True),
        ]
    )
