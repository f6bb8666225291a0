"""A streaming job's read, stored and dropped event counts, accumulated across batches and restarts.

Counts are recorded under the batch ID, after the rows are written and before Spark commits the
batch. Whenever a job is killed, the batch has therefore either been counted or will be retried.
"""

from dataclasses import asdict, dataclass

from tallyhouse.sources.folders import Folder


@dataclass(frozen=True)
class Totals:
    """Counts of events that ``arrived``, were ``stored`` in a closed window or ``dropped`` as late.

    ``newest_micros`` is the latest time to which any event has advanced the job's watermark clock.
    """

    arrived: int = 0
    stored: int = 0
    dropped: int = 0
    newest_micros: int | None = None
    batches: int = 0

    @property
    def open(self) -> int:
        """The number of events in open windows, plus any removed by deduplication."""
        return self.arrived - self.stored - self.dropped

    @classmethod
    def load(cls, folder: Folder) -> "Totals":
        """Load the latest totals from ``folder``, or all zeros if none have been saved."""
        return cls(**folder.read_record())

    def add_to(self, folder: Folder, batch_id: int) -> None:
        """Add one batch's counts to the totals in ``folder``, unless it was already counted."""
        previous = Totals.load(folder)
        if batch_id < previous.batches:
            return
        latest_times = {previous.newest_micros, self.newest_micros} - {None}
        updated = Totals(
            previous.arrived + self.arrived,
            previous.stored + self.stored,
            previous.dropped + self.dropped,
            max(latest_times, default=None),
            batch_id + 1,
        )
        folder.write_record(updated.batches, asdict(updated))
