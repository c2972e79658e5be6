import re
from concurrent.futures import wait
from pathlib import Path

from revisit.sources import scratch

ALLOCATION_BYTES = 100_000
NUM_ALLOCATIONS = 2000


def resident_bytes(spark) -> int:
    status = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status").read_text()
    return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status)[1])


def test_staging_releases_freed_off_heap_memory_to_the_os(spark, started_runs):
    wait(started_runs.values())
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    df = spark.range(3, numPartitions=1)

    def measure_released_bytes() -> int:
        addresses = [
            platform.allocateMemory(ALLOCATION_BYTES) for _ in range(NUM_ALLOCATIONS)
        ]
        for address in addresses:
            platform.setMemory(address, 1, ALLOCATION_BYTES)
        # Keep some blocks allocated so libc does not return the freed ones to the OS on its own.
        in_use = set(addresses[::-20])
        for address in set(addresses) - in_use:
            platform.freeMemory(address)
        rss_before = resident_bytes(spark)
        scratch.stage(df)
        rss_after = resident_bytes(spark)
        for address in in_use:
            platform.freeMemory(address)
        return rss_before - rss_after

    # Retry because the JVM heap may grow during a measurement.
    assert any(
        measure_released_bytes() > NUM_ALLOCATIONS * ALLOCATION_BYTES / 2
        for _ in range(5)
    )
