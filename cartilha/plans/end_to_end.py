"""Run all pipeline layers in order, from downloaded archives to the quality report."""

import logging
from collections.abc import Callable, Sequence

from cartilha.lake import Lake
from cartilha.plans import gold, quality, serving, silver
from cartilha.runtime import new_sortable_id

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "catalog", "quality")


def run(
    lake: Lake,
    load_bronze: Callable[[Lake], object] | None = None,
    layers: Sequence[str] = LAYERS,
    run_id: str | None = None,
    database: str = serving.DATABASE,
    options: silver.SilverOptions | None = None,
) -> quality.Gate | None:
    """Run the selected layers and return the quality gate result if quality was selected.

    `load_bronze` ingests new files. To resume an interrupted run, pass the same `run_id`: completed
    layers are skipped and the incomplete one restarts. Every layer can be rerun without losing or
    duplicating rows. Catalog and quality do not modify data, so they also rerun on resume.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"Unknown layers {sorted(unknown_layers)}; choose from {', '.join(LAYERS)}"
        )
    run_id = run_id or new_sortable_id()
    log.info("Run %s on %s", run_id, lake.root)

    def run_layer_once(layer: str, job: Callable[[], object]) -> None:
        success_marker = lake.root / "runs" / run_id / f"{layer}.done"
        if success_marker.exists():
            log.info("Layer %s is done already", layer)
        else:
            job()
            success_marker.touch()

    def publish_gold() -> None:
        if lake.silver.has_files():
            gold.run(lake)
        else:
            log.warning("Gold was not published, as there is no Silver table")

    if "bronze" in layers and load_bronze:
        run_layer_once("bronze", lambda: load_bronze(lake))
    if "silver" in layers:
        run_layer_once("silver", lambda: silver.run(lake, options))
    if "gold" in layers:
        run_layer_once("gold", publish_gold)
    if "catalog" in layers:
        serving.register_tables(lake, database)
    return quality.run(lake) if "quality" in layers else None
