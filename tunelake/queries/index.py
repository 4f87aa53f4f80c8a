"""Registry of predefined queries by name, built from each query module's `__all__`."""

from tunelake.queries import (
    catalog,
    ingestion,
    listening,
    models,
    operations,
    quality,
    serving,
    streams,
)

MODULES = (ingestion, catalog, quality, models, serving, listening, operations, streams)
QUERIES = {name: getattr(module, name) for module in MODULES for name in module.__all__}
