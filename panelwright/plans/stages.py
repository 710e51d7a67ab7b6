"""Resumable execution of multi-stage jobs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from panelwright.plans.report import Report
from panelwright.store import Store

logger = logging.getLogger(__name__)


def run_stages(
    store: Store,
    job: str,
    stages: Mapping[str, Callable[[], Report]],
    run_id: str | None,
) -> dict[str, str]:
    """Run the stages in order, skipping those completed by an earlier attempt with the same ``run_id``.

    Stages are idempotent, so restarting with a new run ID is also safe, just slower. Returns the run ID and each
    stage's headline, keyed by stage name. Each stage's full report is saved under ``_runs``.
    """
    results = {"run_id": run_id or uuid.uuid4().hex}
    for stage_number, (name, stage) in enumerate(stages.items(), start=1):
        marker_path = f"_runs/{job}/{results['run_id']}/{name}"
        is_done = store.root.exists(marker_path)
        status = "already done" if is_done else "starting"
        logger.info(
            "%s %s, stage %d of %d, %s: %s",
            job,
            results["run_id"],
            stage_number,
            len(stages),
            name,
            status,
        )
        if not is_done:
            store.root.publish_text(marker_path, stage().summary)
        results[name] = f"[{store.root.read_text(marker_path).splitlines()[0]}]"
    return results
