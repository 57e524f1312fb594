"""Stream individual card files without collecting the file listing in a single process.

Executors list the landing folder and pack its new files into a table, one Parquet file per micro-batch, and the
stream reads from that table. The folder is listed again only when the stream has caught up.
"""

from collections.abc import Callable
from concurrent.futures import Future
from threading import Lock, Thread

from pyspark.sql.streaming import StreamingQuery


class FolderStream:
    """A streaming query and the background thread that packs its input files, controlled like a `StreamingQuery`."""

    def __init__(
        self, query: StreamingQuery, pack_files: Callable[[], None], poll_seconds: float
    ) -> None:
        self.query = query
        self._pack = pack_files
        self._packing = Lock()
        self._outcome = Future()
        Thread(
            target=self._keep_packing,
            args=[poll_seconds],
            name="card-packer",
            daemon=True,
        ).start()

    def _keep_packing(self, poll_seconds: float) -> None:
        try:
            self.query.processAllAvailable()
            while not self.query.awaitTermination(poll_seconds):
                self.processAllAvailable()
        except Exception as error:
            self._outcome.set_exception(error)
            self.query.stop()
        else:
            self._outcome.set_result(None)

    def processAllAvailable(self) -> None:
        """Block until every file that has landed so far is processed."""
        with self._packing:
            self.query.processAllAvailable()
            self._pack()
        self.query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until the stream terminates, raising any exception from the query or the packing thread."""
        self.query.awaitTermination()
        self._outcome.result()

    def stop(self) -> None:
        """Stop the query and wait for the packing thread to finish."""
        self.query.stop()
        self._outcome.exception()
