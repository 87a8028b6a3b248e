"""SparkSession helpers and recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_BATCH_BYTES = 2 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Loading ICU case mappings takes seconds per JVM, and Java's built-in rules handle Spanish.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording Python call sites multiplies the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over the recommended ones."""
    builder = SparkSession.builder.appName("scoopflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``FILE_BATCH_BYTES``, without splitting rows.

    Spark's default of 10,000 rows suits small values. When rows hold whole files, a batch can reach
    64 MB, and a worker keeps several copies of it. Spark reads the limit at execution time, so it
    is left set on the session. A limit already configured by the caller is not overridden.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(FILE_BATCH_BYTES))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session for a single scan, overriding settings that have no reader option."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    runtime_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_conf.get(key) != value
    }
    for key, value in {**runtime_conf, **overrides}.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
