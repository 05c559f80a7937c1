"""Memory of the Python workers."""

import pyarrow as pa


def release_memory() -> None:
    """Give back what Arrow keeps of earlier batches; idle workers would hold on to it."""
    pa.default_memory_pool().release_unused()
