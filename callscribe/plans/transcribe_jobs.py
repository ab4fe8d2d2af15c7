"""Transcription jobs: recordings to stored transcripts ("bronze") to ordered conversations.

Every job takes a session and the folder holding the tables. The recognizer is a
:class:`~callscribe.models.recognizers.RecognizerSpec`; stored models are looked up by URI in
the ``models`` catalogue on the driver (one row), and only the resulting spec travels to the
workers, which load the model themselves.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscribe.models.recognizers import RecognizerSpec
from callscribe.operators import by_path, corpus, pieces
from callscribe.operators import transcripts as tr
from callscribe.operators.transcribe import register_sql, transcribe, transcribe_with_models
from callscribe.session import read_table, scratch_dir
from callscribe.sources import files, tables

DEFAULT_SPEC = RecognizerSpec(size="large-v2")


def _recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "recordings")


# --- the model catalogue ----------------------------------------------------------------------


def model_spec(models: DataFrame, model_uri: str) -> RecognizerSpec:
    """The spec of a catalogued model; fails (before any audio is read) for an unknown URI."""
    rows = models.where(F.col("model_uri") == model_uri).select("size", "sample_rate", "device").limit(2).collect()
    if not rows:
        raise KeyError(f"model {model_uri!r} is not in the model catalogue")
    row = rows[0]
    return RecognizerSpec(size=row["size"], sample_rate=int(row["sample_rate"]), device=row["device"], uri=model_uri)


def latest_model(models: DataFrame) -> str:
    """URI of the most recently registered model."""
    row = models.agg(F.max_by("model_uri", F.coalesce("registered_at", F.lit(dt.datetime(1970, 1, 1)))).alias("uri")).first()
    if row is None or row["uri"] is None:
        raise KeyError("the model catalogue is empty")
    return row["uri"]


def catalogue_specs(models: DataFrame) -> list[RecognizerSpec]:
    """All catalogued models as specs: a row per registered model, however much audio there is."""
    return [
        RecognizerSpec(size=r["size"], sample_rate=int(r["sample_rate"]), device=r["device"], uri=r["model_uri"])
        for r in models.select("model_uri", "size", "sample_rate", "device").collect()
    ]


# --- one column per file ----------------------------------------------------------------------


def _per_file(spark: SparkSession, base_dir: str, mode: str, spec: RecognizerSpec | None) -> DataFrame:
    recs = _recordings(spark, base_dir)
    return recs.select("path", transcribe("content", spec or DEFAULT_SPEC, mode).alias("transcription"))


def transcribe_mono(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """One transcript per recording of all channels mixed to one."""
    return _per_file(spark, base_dir, "mix", spec)


def transcribe_left(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """One transcript per recording of its left channel (the caller)."""
    return _per_file(spark, base_dir, "left", spec)


def transcribe_right(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """One transcript per recording of its right channel (the agent)."""
    return _per_file(spark, base_dir, "right", spec)


def transcribe_stereo(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """The pair ``[left, right]`` of transcripts per recording, from one decode."""
    return _per_file(spark, base_dir, "stereo", spec)


def transcribe_from_model(spark: SparkSession, base_dir: str, model_uri: str | None = None) -> DataFrame:
    """The ``[left, right]`` pair made by a catalogued stored model (default: the latest registered)."""
    models = read_table(spark, base_dir, "models")
    uri = model_uri or latest_model(models)
    spec = model_spec(models, uri)
    recs = _recordings(spark, base_dir)
    return recs.select("path", F.lit(uri).alias("model_uri"), transcribe("content", spec, "stereo").alias("transcription"))


def transcribe_pcm(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """Transcripts of raw 16 kHz mono clips, with no audio decoder."""
    clips = read_table(spark, base_dir, "pcm_clips")
    pcm_spec = RecognizerSpec(**{**(spec or DEFAULT_SPEC).__dict__, "sample_rate": 16000})
    return clips.select("path", transcribe("content", pcm_spec, "pcm").alias("transcription"))


def transcribe_sql(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """The transcription functions registered for SQL, used from a SQL query."""
    models = read_table(spark, base_dir, "models")
    register_sql(spark, spec or DEFAULT_SPEC, model_spec(models, latest_model(models)))
    _recordings(spark, base_dir).createOrReplaceTempView("recordings")
    return spark.sql("SELECT path, transcribe_lr(content) AS transcription FROM recordings")


# --- bronze and conversations -----------------------------------------------------------------


def write_bronze(recordings: DataFrame, target: str, spec: RecognizerSpec, glob: str = "*.wav",
                 model_uri: str | None = None, keep_content: bool = False) -> DataFrame:
    """Transcribe both channels of every selected file and replace the bronze table at ``target``.

    Undecodable files are kept with a null transcription and an error text. The table is
    stored before anything reads it back, so the recognizer runs exactly once per file and side.
    Audio bytes are not stored unless ``keep_content`` is set.
    """
    selected = files.select_files(recordings.select("path", "length", "content"), glob)
    result = transcribe("content", spec, "stereo", on_error="record")
    cols = [F.col("path"), F.col("length")]
    if model_uri is not None:
        cols.append(F.lit(model_uri).alias("model_uri"))
    kept = [F.col("content")] if keep_content else []
    bronze = selected.select(*cols, *kept, result.alias("_r")).select(
        *[c for c in ["path", "length", "model_uri"] if c != "model_uri" or model_uri is not None],
        F.col("_r.transcription").alias("transcription"),
        F.col("_r.error").alias("error"),
        *kept,
    )
    tables.write_table(bronze, target)
    return tables.read_table(recordings.sparkSession, target)


def transcribe_to_bronze(spark: SparkSession, base_dir: str, glob: str = "*.wav", spec: RecognizerSpec | None = None,
                         target: str | None = None) -> DataFrame:
    """Bronze rows (path, length, transcription pair, error) for the selected recordings."""
    target = target or scratch_dir(spark, "bronze")
    return write_bronze(_recordings(spark, base_dir), target, spec or DEFAULT_SPEC, glob)


def transcribe_registered_model_to_bronze(spark: SparkSession, base_dir: str, model_uri: str | None = None,
                                          glob: str = "*.wav", target: str | None = None) -> DataFrame:
    """Bronze rows made by a catalogued stored model (default: the latest registered)."""
    models = read_table(spark, base_dir, "models")
    uri = model_uri or latest_model(models)
    spec = model_spec(models, uri)
    target = target or scratch_dir(spark, "bronze-model")
    return write_bronze(_recordings(spark, base_dir), target, spec, glob, model_uri=uri)


def call_conversations(spark: SparkSession, base_dir: str, glob: str = "*.wav", spec: RecognizerSpec | None = None,
                       bronze: str | None = None) -> DataFrame:
    """Flagship: transcribe each call's two channels, store them, and return ordered segments."""
    stored = transcribe_to_bronze(spark, base_dir, glob, spec, bronze)
    return tr.conversation(stored, keep=("path",), columns=("who", "id", "start", "end", "text"))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decodable recording transcribed per side by every catalogued model, side by side.

    A model that can't be loaded still gives its rows, with the reason in ``error``.
    """
    specs = catalogue_specs(read_table(spark, base_dir, "models"))
    pairs = transcribe_with_models(_recordings(spark, base_dir), specs)
    sides = tr.parsed_sides(pairs, keep=("path", "model_uri", "error"))
    return sides.select(
        "path",
        "model_uri",
        "who",
        F.when(F.col("segments").isNotNull(), F.size("segments")).cast("int").alias("segments"),
        "text",
        "language",
        "error",
    )


# --- incremental runs -------------------------------------------------------------------------


def incremental_candidates(recordings: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Recordings (``.wav`` in any case, not ``_``-prefixed) whose current version has no bronze row."""
    name = files.file_name()
    wav_files = recordings.where(F.lower(name).endswith(".wav") & ~name.startswith("_"))
    if bronze is None:
        return wav_files
    versions = bronze.select(*corpus.VERSION_KEY).dropDuplicates()
    return wav_files.join(versions, corpus.VERSION_KEY, "left_anti")


def transcribe_incremental(recordings: DataFrame, bronze_target: str, spec: RecognizerSpec,
                           known: DataFrame | None = None, slice_files: int = 10_000) -> DataFrame:
    """Transcribe the recordings that bronze lacks, append them to it, and return the rows added.

    ``known`` names further stored transcripts, in another table, that count as done. Work goes from the
    oldest recordings to the newest in slices of about ``slice_files`` files, each committed as one
    addition: a run that is stopped continues after its last slice, and a rerun after a success finds
    nothing to do and writes nothing. Slices are ranges of the modification time, which the scan of the audio
    can prune by; where many files share one time, they are divided further by a hash of their paths.
    """
    spark = recordings.sparkSession
    done = [known] if known is not None else []
    if tables.table_exists(spark, bronze_target):
        done.append(tables.read_table(spark, bronze_target))
    versions = reduce(DataFrame.unionByName, [d.select(*corpus.VERSION_KEY) for d in done]) if done else None
    todo = incremental_candidates(recordings, versions)
    micros = F.unix_micros("modificationTime")
    files_left = todo.select(*corpus.VERSION_KEY).count()
    shares = [i / n for n in [-(-files_left // slice_files)] for i in range(1, n)]
    bounds = todo.agg(F.percentile_approx(micros, shares)).first()[0] if shares else []
    time = F.col("modificationTime")
    # A bound that comes up n times, for n > 1, ends a range with the files of up to n + 1 slices.
    slices = {bound: n + (n > 1) for bound, n in sorted(Counter(bounds).items())}
    edges = [F.timestamp_micros(F.lit(b)) for b in slices]

    def transcribed(chosen: DataFrame) -> DataFrame:
        return chosen.select(
            *corpus.VERSION_KEY,
            transcribe("content", spec, "stereo").alias("transcription"),
            F.lit(spec.label()).alias("model"),
            F.current_timestamp().alias("transcribed_at"),
        )

    if not files_left:
        return transcribed(todo.limit(0))
    folders = []
    for after, until, parts in zip([None, *edges], [*edges, None], [*slices.values(), 1]):
        # The first range also takes files whose time is unknown.
        inside = F.lit(True) if until is None else time <= until
        inside = (inside | time.isNull()) if after is None else (inside & (time > after))
        for part in range(parts):
            chosen = todo.where(inside & (F.pmod(F.xxhash64("path"), F.lit(parts)) == part))
            folders.append(tables.append_table(transcribed(chosen), bronze_target))
    return spark.read.parquet(*folders)


def incremental_transcription(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None,
                              bronze: str | None = None) -> DataFrame:
    """Add transcripts of new or changed recordings to bronze; those in ``transcriptions`` count as done."""
    bronze = bronze or scratch_dir(spark, "bronze-incremental")
    known = read_table(spark, base_dir, "transcriptions")
    return transcribe_incremental(_recordings(spark, base_dir), bronze, spec or DEFAULT_SPEC, known)


# --- by path ----------------------------------------------------------------------------------


def transcribe_path_list(paths: DataFrame, spec: RecognizerSpec | None = None, partitions: int | None = None) -> DataFrame:
    """One transcript (all channels mixed) of each file named in ``paths.path``."""
    return by_path.transcribe_files(paths, spec or RecognizerSpec(size="base"), "mix", partitions)


def transcribe_stereo_path_list(paths: DataFrame, spec: RecognizerSpec | None = None, side: str = "both",
                                partitions: int | None = None) -> DataFrame:
    """The pair ``[left, right]`` of transcripts of each file named in ``paths.path``.

    ``side`` is ``both``, ``left`` or ``right``; the side not asked for is null.
    """
    return by_path.transcribe_files(paths, spec or RecognizerSpec(size="base"), side, partitions)


def transcribe_stereo_paths(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None, side: str = "both") -> DataFrame:
    """Both sides (or one) of the files named by the recordings table's paths, read from storage by path."""
    return transcribe_stereo_path_list(_recordings(spark, base_dir).select("path"), spec, side)


def transcribe_paths(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None) -> DataFrame:
    """Transcribe the files named by the recordings table's paths, read from storage by path."""
    return transcribe_path_list(_recordings(spark, base_dir).select("path"), spec)


# --- long recordings --------------------------------------------------------------------------


def transcribe_in_pieces(spark: SparkSession, base_dir: str, spec: RecognizerSpec | None = None,
                         piece_seconds: float = 10.0) -> DataFrame:
    """Each recording cut into short pieces for many workers, and joined into one transcript per side."""
    return pieces.transcribe_pieces(_recordings(spark, base_dir), spec or DEFAULT_SPEC, piece_seconds)
