"""Run one job from the command line: ``python -m sessionrec JOB FOLDER [OUT] [OPTIONS]``.

OPTIONS are the job's own arguments as a JSON object, such as
``{"as_of": "2025-05-31", "out": "/data/recommendations", "params": {"n_epochs": 5}}``.

The job's result is written as Parquet to OUT (or only counted when OUT is
omitted).  Any error prints its trace and exits with status 1, so a scheduler
sees the failure; a rerun starts over and replaces every output.
"""

from __future__ import annotations

import json
import logging
import sys
import traceback

from sessionrec.plans import labels, logs, reports, saved_model, training
from sessionrec.session import build_session
from sessionrec.streaming import streams

JOBS = {
    "training_rows": labels.training_rows,
    "product_labels": labels.product_labels,
    "session_labels": labels.session_labels,
    "clean_product_views": labels.clean_product_views,
    "preprocess_training_export": logs.preprocess_training_export,
    "evaluate_saved_model": saved_model.evaluate_saved_model,
    "publish_recommendations": saved_model.publish_recommendations,
    "train_and_evaluate": training.train_and_evaluate,
    "evaluate_stored_model": training.evaluate_stored_model,
    "tune_parameters": training.tune_parameters,
    "recommendation_job": training.recommendation_job,
    "scheduled_recommendations": training.scheduled_recommendations,
    "backfill_recommendations": training.backfill_recommendations,
    "recommendation_gaps": reports.recommendation_gaps,
    "evaluate_test_logs": reports.evaluate_test_logs,
    "published_list_accuracy": reports.published_list_accuracy,
    "experiment_datasets": logs.experiment_datasets,
    "stream_clean_product_views": streams.stream_clean_product_views,
    "stream_item_support": streams.stream_item_support,
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(f"usage: python -m sessionrec JOB FOLDER [OUT] [OPTIONS]; jobs: {', '.join(sorted(JOBS))}", file=sys.stderr)
        return 2
    name, folder = argv[0], argv[1]
    rest = argv[2:]
    options = json.loads(rest.pop()) if rest and rest[-1].startswith("{") else {}
    out = rest[0] if rest else None
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sessionrec").setLevel(logging.INFO)
    try:
        spark = build_session(master=None, app=f"sessionrec-{name}")
        result = JOBS[name](spark, folder, **options)
        if out:
            result.write.mode("overwrite").parquet(out)
        else:
            print(f"{name}: {result.count()} rows")
        return 0
    except Exception:
        traceback.print_exc()
        return 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
