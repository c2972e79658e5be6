"""Lineage metadata for each published day of the score table."""

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from revisit.sources.files import METADATA_THREADS, HadoopPath


@dataclass(frozen=True)
class ScoringReceipt:
    """The model's retrain date, and the count and latest load time of a day's scorable rows.

    Rows are counted before eligibility filtering, so audience changes do not look like new data.
    """

    retrain_date: str
    n_rows: int = 0
    loaded_until: str | None = None


@dataclass(frozen=True)
class ReceiptStore:
    """One JSON file per day, written after its scores so that an interrupted day is rescored."""

    folder: HadoopPath

    def write(self, receipts: Mapping[str, ScoringReceipt]) -> None:
        def write_receipt(day: str) -> None:
            (self.folder / f"{day}.json").write_text(json.dumps(asdict(receipts[day])))

        with ThreadPoolExecutor(METADATA_THREADS) as pool:
            list(pool.map(write_receipt, receipts))

    def read(self) -> dict[str, ScoringReceipt]:
        """Return the receipts keyed by day, skipping partially written files."""
        days = [name.removesuffix(".json") for name in self.folder.data_names()]
        with ThreadPoolExecutor(METADATA_THREADS) as pool:
            return {
                day: receipt
                for day, receipt in zip(days, pool.map(self._read_one, days))
                if receipt
            }

    def _read_one(self, day: str) -> ScoringReceipt | None:
        try:
            return ScoringReceipt(
                **json.loads((self.folder / f"{day}.json").read_text())
            )
        except json.JSONDecodeError:
            return None
