"""Jobs over the recordings table: file selection, headers, decoding, derived audio, inventory.

Each takes a session and the folder holding the tables. ``recordings`` is a whole-file listing
(``path, modificationTime, length, content``), the shape Spark's ``binaryFile`` source gives;
the same operators apply unchanged to :func:`callscribe.sources.files.read_audio`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscribe.operators import audio, clips, copies, levels
from callscribe.operators.analytics import time_bounds_check
from callscribe.session import cut_lineage, read_table, scratch_dir
from callscribe.sources import files, tables


def _recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "recordings")


def audio_scan(spark: SparkSession, base_dir: str, glob: str = "48*.wav") -> DataFrame:
    """Whole files whose name matches ``glob``, with their bytes."""
    return files.select_files(_recordings(spark, base_dir), glob).select("path", "modificationTime", "length", "content")


def audio_list(spark: SparkSession, base_dir: str, glob: str = "*") -> DataFrame:
    """Matching files with times and sizes, without reading their bytes."""
    return files.list_files(_recordings(spark, base_dir), glob)


def audio_count(spark: SparkSession, base_dir: str, glob: str = "48*.wav") -> DataFrame:
    """Number of files whose name matches ``glob``."""
    return files.count_files(_recordings(spark, base_dir), glob)


def audio_path_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose path ends in ``.wav`` and contains ``/48`` anywhere."""
    return files.filter_paths(_recordings(spark, base_dir).select("path", "length"))


def audio_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coding, rate, channels, bits, frames, duration and truncation of every recording."""
    return audio.probe(_recordings(spark, base_dir)).drop("length", "reason")


def audio_decode_quarantine(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every recording marked decodable or not, undecodable ones written to a quarantine table."""
    probed = audio.probe(_recordings(spark, base_dir)).select(
        "path", F.col("reason").isNull().alias("decodable"), "reason"
    )
    probed = cut_lineage(probed)
    target = quarantine or scratch_dir(spark, "audio-quarantine")
    tables.write_table(probed.where(~F.col("decodable")), target)
    return probed


def audio_format_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and seconds per (codec, rate, channels, bits); undecodable files in a null row."""
    probed = audio.probe(_recordings(spark, base_dir))
    return probed.groupBy("codec", "sample_rate", "channels", "bits_per_sample").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.sum("duration_s").alias("seconds"),
    )


def corpus_duration_quantiles(
    spark: SparkSession, base_dir: str, quantiles: Sequence[float] = (0.01, 0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of decodable recordings' durations."""
    probed = audio.probe(_recordings(spark, base_dir)).where(F.col("reason").isNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = probed.agg(F.percentile_approx("duration_s", qs, accuracy).alias("_v"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("seconds")))).select(
        F.col("q").cast("double").alias("q"), F.col("seconds").cast("double").alias("seconds")
    )


def audio_decode(spark: SparkSession, base_dir: str, channel: str = "mix", rate: int = 16000) -> DataFrame:
    """Mono float waveforms at ``rate`` (channel mix by default)."""
    return audio.decode(_recordings(spark, base_dir), channel, rate)


def audio_select_channel(spark: SparkSession, base_dir: str, channel: str = "left") -> DataFrame:
    """The left (default) or right channel of each decodable recording as a mono 16-bit WAV."""
    return audio.select_channel(_recordings(spark, base_dir), channel)


def audio_split_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two mono 16-bit WAVs, left and right, per decodable recording."""
    return audio.split_channels(_recordings(spark, base_dir))


def audio_downmix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All channels of each decodable recording mixed into one mono 16-bit WAV."""
    return audio.downmix(_recordings(spark, base_dir))


def audio_resample(spark: SparkSession, base_dir: str, rate: int = 16000) -> DataFrame:
    """Each decodable recording converted to ``rate`` Hz, channels kept, as a 16-bit WAV."""
    return audio.resample_audio(_recordings(spark, base_dir), rate)


def audio_trim(spark: SparkSession, base_dir: str, start: float = 10.0) -> DataFrame:
    """Each decodable recording without its first ``start`` seconds, in its own coding."""
    return audio.trim(_recordings(spark, base_dir), start)


def trim_variants(spark: SparkSession, base_dir: str, offsets: Sequence[float] = (0.5, 1.0, 2.0)) -> DataFrame:
    """One trimmed copy of each decodable recording per offset in ``offsets`` (seconds)."""
    return audio.trim_variants(_recordings(spark, base_dir), offsets)


def audio_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signal statistics per channel, and pooled over all channels, of each decodable recording."""
    return audio.stats(_recordings(spark, base_dir))


def channel_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly and how late each speaker is heard in the other's channel."""
    return audio.channel_leakage(_recordings(spark, base_dir))


def level_profiles(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Loudness quantiles of each side by day and month, from summaries that only new recordings add to."""
    store = store or scratch_dir(spark, "levels")
    levels.add_recordings(_recordings(spark, base_dir), store)
    return levels.profiles(spark, store)


def segment_clips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sound of every transcribed segment, cut out of its side of the recording."""
    return clips.segment_clips(_recordings(spark, base_dir), read_table(spark, base_dir, "transcriptions"))


def mute_sensitive_speech(spark: SparkSession, base_dir: str, words: Sequence[str] = ("account", "number"),
                          transcripts: str | None = None) -> DataFrame:
    """Recordings with sensitive segments silenced; their transcripts, blanked alike, are stored in ``transcripts``."""
    recordings, stored = _recordings(spark, base_dir), read_table(spark, base_dir, "transcriptions")
    tables.write_table(clips.blanked_transcripts(recordings, stored, words), transcripts or scratch_dir(spark, "blanked"))
    return clips.muted(recordings, stored, words)


def audio_pcm_to_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headerless 16-bit clips as float waveforms; WAV files and odd byte counts are rejected."""
    return audio.pcm_to_float(read_table(spark, base_dir, "pcm_clips"))


def transcript_time_bounds_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored segments whose times are impossible for the recording version they describe."""
    recordings = _recordings(spark, base_dir)
    durations = (
        audio.probe(recordings)
        .where(F.col("reason").isNull())
        .select("path", "length", "duration_s")
        .join(recordings.select("path", "modificationTime", "length"), ["path", "length"])
    )
    return time_bounds_check(read_table(spark, base_dir, "transcriptions"), durations)


def trimmed_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings that are another recording with its beginning cut off, with the offset."""
    return copies.trimmed_copies(_recordings(spark, base_dir))


def recording_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings grouped into families linked by identical content or trimming, through any chain."""
    return copies.recording_families(_recordings(spark, base_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names), for tests.

_NAMED = "(SELECT *, regexp_extract(path, '[^/]*$') AS name FROM recordings)"
_VISIBLE = "NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND length > 0"

VISIBLE_FILES_SQL = f"""
SELECT path, modificationTime, length FROM {_NAMED} WHERE {_VISIBLE}
"""

FILES_NAMED_48_WAV_SQL = f"""
SELECT path, modificationTime, length, content FROM {_NAMED} WHERE {_VISIBLE} AND name LIKE '48%.wav'
"""

COUNT_FILES_NAMED_48_WAV_SQL = f"""
SELECT count(*) AS n FROM {_NAMED} WHERE {_VISIBLE} AND name LIKE '48%.wav'
"""

WAV_PATHS_CONTAINING_48_SQL = """
SELECT path, length FROM recordings WHERE path LIKE '%.wav' AND contains(path, '/48')
"""


def _le(hex_col: str, byte_offset: str, width: int) -> str:
    """SQL reading an unsigned little-endian integer of ``width`` bytes from a hex string."""
    pairs = " || ".join(f"substr({hex_col}, 2 * ({byte_offset}) + {2 * i + 1}, 2)" for i in reversed(range(width)))
    return f"CAST(('0x' || {pairs}) AS BIGINT)"


# The RIFF/WAVE header rules, stated in SQL: walk the chunks by declared size (odd sizes
# padded); the last `fmt ` chunk seen before the first `data` chunk describes the coding.
WAV_HEADERS_SQL = f"""
WITH RECURSIVE files AS (
  SELECT path, hex(content) AS hx, octet_length(content) AS n FROM recordings
),
walk AS (
  SELECT path, 12::BIGINT AS off, NULL::BIGINT AS fmt_body, NULL::BIGINT AS fmt_len,
         NULL::BIGINT AS data_body, NULL::BIGINT AS data_size, false AS stop
  FROM files WHERE n >= 12 AND substr(hx, 1, 8) = '52494646' AND substr(hx, 17, 8) = '57415645'
  UNION ALL
  SELECT w.path,
         w.off + 8 + {_le('f.hx', 'w.off + 4', 4)} + ({_le('f.hx', 'w.off + 4', 4)} % 2),
         CASE WHEN substr(f.hx, 2 * w.off + 1, 8) = '666D7420' THEN w.off + 8 ELSE w.fmt_body END,
         CASE WHEN substr(f.hx, 2 * w.off + 1, 8) = '666D7420'
              THEN least({_le('f.hx', 'w.off + 4', 4)}, f.n - (w.off + 8)) ELSE w.fmt_len END,
         CASE WHEN substr(f.hx, 2 * w.off + 1, 8) = '64617461' THEN w.off + 8 END,
         CASE WHEN substr(f.hx, 2 * w.off + 1, 8) = '64617461' THEN {_le('f.hx', 'w.off + 4', 4)} END,
         substr(f.hx, 2 * w.off + 1, 8) = '64617461'
           OR (substr(f.hx, 2 * w.off + 1, 8) = '666D7420' AND w.off + 8 + 16 > f.n)
  FROM walk w JOIN files f ON f.path = w.path
  WHERE NOT w.stop AND w.off + 8 <= f.n
),
found AS (
  SELECT w.path, f.hx, f.n, w.fmt_body, w.fmt_len, w.data_body, w.data_size
  FROM walk w JOIN files f ON f.path = w.path
  WHERE w.stop AND w.data_body IS NOT NULL AND w.fmt_body IS NOT NULL AND w.fmt_len >= 16
),
fields AS (
  SELECT path, n, data_body, data_size, fmt_len,
         {_le('hx', 'fmt_body', 2)} AS tag0, {_le('hx', 'fmt_body + 2', 2)} AS channels,
         {_le('hx', 'fmt_body + 4', 4)} AS rate, {_le('hx', 'fmt_body + 14', 2)} AS bits,
         CASE WHEN fmt_len >= 26 THEN {_le('hx', 'fmt_body + 24', 2)} END AS sub_tag
  FROM found
),
coded AS (
  SELECT *, CASE WHEN tag0 = 65534 THEN sub_tag ELSE tag0 END AS tag FROM fields
  WHERE tag0 <> 65534 OR fmt_len >= 26
),
described AS (
  SELECT path, n, data_body, data_size, channels, rate, bits,
         CASE WHEN tag = 1 AND bits = 8 THEN 'pcm_u8' WHEN tag = 1 AND bits = 16 THEN 'pcm_s16'
              WHEN tag = 1 AND bits = 24 THEN 'pcm_s24' WHEN tag = 1 AND bits = 32 THEN 'pcm_s32'
              WHEN tag = 3 AND bits = 32 THEN 'float32' WHEN tag = 7 AND bits = 8 THEN 'mulaw'
              WHEN tag = 6 AND bits = 8 THEN 'alaw' END AS codec
  FROM coded WHERE channels >= 1 AND rate >= 1
),
decodable AS (
  SELECT path, codec, CAST(rate AS INTEGER) AS sample_rate, CAST(channels AS INTEGER) AS channels,
         CAST(bits AS INTEGER) AS bits_per_sample,
         CAST(greatest(least(data_size, n - data_body), 0) // (channels * bits // 8) AS BIGINT) AS frames,
         data_size > greatest(least(data_size, n - data_body), 0) AS truncated
  FROM described WHERE codec IS NOT NULL
)
SELECT r.path, d.codec, d.sample_rate, d.channels, d.bits_per_sample, d.frames,
       d.frames / d.sample_rate AS duration_s, d.truncated, r.length
FROM recordings r LEFT JOIN decodable d ON d.path = r.path
"""

PROBED_HEADERS_SQL = f"""
SELECT path, codec, sample_rate, channels, bits_per_sample, frames, duration_s, truncated FROM ({WAV_HEADERS_SQL})
"""

DECODABLE_RECORDINGS_SQL = f"""
SELECT path, codec IS NOT NULL AS decodable FROM ({WAV_HEADERS_SQL})
"""

FORMAT_INVENTORY_SQL = f"""
SELECT codec, sample_rate, channels, bits_per_sample, count(*) AS files, sum(length) AS bytes, sum(duration_s) AS seconds
FROM ({WAV_HEADERS_SQL}) GROUP BY codec, sample_rate, channels, bits_per_sample
"""
