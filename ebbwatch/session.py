"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Event, Lock, Thread

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM doesn't JIT-compile larger methods, so falling back from whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
BROADCAST_BLOCK_SETTING = "spark.broadcast.blockSize"
# The JVM may reserve entire heap regions for a single array of 512 KB or more (humongous allocation).
SMALL_BROADCAST_BLOCK = "128k"
CLEANUP_SECONDS = 30
_memory_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ebbwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the default broadcast block size, as the driver allocates a full 4 MB block even for tiny broadcasts."""
    # Broadcasts use the SparkContext configuration, which ``spark.conf`` can't modify.
    settings = spark._jsc.sc().conf()
    with ExitStack() as stack:
        if not settings.contains(BROADCAST_BLOCK_SETTING):
            settings.set(BROADCAST_BLOCK_SETTING, SMALL_BROADCAST_BLOCK)
            stack.callback(settings.remove, BROADCAST_BLOCK_SETTING)
        yield


@contextmanager
def _periodic_gc(spark: SparkSession) -> Iterator[None]:
    """Trigger JVM garbage collection periodically from a background thread.

    Spark cleans up unused shuffles and broadcasts only after a GC, and requests one just every 30 minutes.
    """
    stop_event = Event()

    def run_gc_loop() -> None:
        while not stop_event.wait(CLEANUP_SECONDS):
            spark._jvm.System.gc()

    gc_thread = Thread(target=run_gc_loop, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


@contextmanager
def lean_driver(spark: SparkSession) -> Iterator[None]:
    """Limit driver heap growth while the block runs thousands of short jobs, such as during model training.

    Uses a small broadcast block size unless the user has configured one, and triggers garbage collection every
    ``CLEANUP_SECONDS``. When nested, only the outermost call takes effect.
    """
    with ExitStack() as stack:
        if _memory_settings_lock.acquire(blocking=False):
            stack.callback(_memory_settings_lock.release)
            stack.enter_context(_small_broadcast_blocks(spark))
            stack.enter_context(_periodic_gc(spark))
        yield
