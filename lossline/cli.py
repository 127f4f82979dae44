"""Command-line interface with one subcommand per job, generated from the job's signature and docstring."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from lossline.jobs import (
    benchmark,
    deliveries,
    drift,
    evaluation,
    explanation,
    features,
    indexing,
    ingest,
    investigation,
    model_run,
    pipelines,
    retriever_review,
    revalidation,
    risk,
    scoring,
    serving,
    training,
    triage,
    tuning,
)
from lossline.runtime.bounded import NoDataError
from lossline.runtime.session import build_session
from lossline.sources.outputs import MissingInputError
from lossline.sources.schemas import MissingColumnsError
from lossline.streaming import card_features, monitoring, requests, transactions

JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest": ingest.ingest_files,
    "merge": ingest.merge_delivery,
    "parse-requests": ingest.ingest_requests,
    "category-stats": features.fit_category_stats,
    "features": features.build_features,
    "fraud-patterns": features.measure_fraud_patterns,
    "train": training.train_models,
    "train-one": training.train_model,
    "tune": tuning.tune_boosted_model,
    "fit-pipeline": pipelines.fit_pipeline,
    "benchmark": benchmark.benchmark_masked,
    "evaluate": evaluation.evaluate_scores,
    "cost-curves": evaluation.write_cost_curves,
    "holdout": evaluation.evaluate_holdout,
    "holdout-files": evaluation.evaluate_files,
    "challenge": revalidation.challenge_model,
    "risk": risk.report_risk,
    "drift": drift.report_drift,
    "serving-skew": serving.report_serving_skew,
    "score": scoring.score_table,
    "score-files": scoring.score_files,
    "score-pipeline": pipelines.score_with_pipeline,
    "package-model": deliveries.package_model,
    "score-delivery": deliveries.score_delivery,
    "explain": explanation.explain_model,
    "explain-alerts": explanation.explain_alerts,
    "chunk-policies": indexing.chunk_policies,
    "index-guidance": indexing.index_guidance,
    "index-guidance-vectors": indexing.index_guidance_vectors,
    "index-policies": indexing.index_policies,
    "embed-policies": indexing.embed_policies,
    "search": indexing.search_index,
    "triage": triage.triage_files,
    "investigate": investigation.investigate_riskiest,
    "investigate-alerts": investigation.investigate_logged_alerts,
    "review": investigation.review_dispositions,
    "review-retrievers": retriever_review.review_retrievers,
    "run": model_run.run_stages,
    "stream-ingest": transactions.ingest_transactions,
    "stream-score": requests.score_requests,
    "stream-explain": requests.explain_requests,
    "stream-investigate": requests.investigate_requests,
    "stream-card-features": card_features.track_card_features,
    "stream-daily-alerts": monitoring.track_daily_alerts,
    "stream-thresholds": monitoring.refresh_thresholds,
    "stream-score-drift": monitoring.watch_score_drift,
}

# Option value converters, keyed by type name. Model loaders are specified as 'package.module:name'.
_CONVERTERS = {
    "str": str,
    "int": int,
    "float": float,
    "Embedder": pkgutil.resolve_name,
    "DrafterLoader": pkgutil.resolve_name,
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_name: str, default: Any
) -> None:
    if isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": 2, "metavar": ("LOW", "HIGH")}
    else:
        kwargs = {"type": _CONVERTERS[type_name.removesuffix(" | None")]}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lossline", description="Cost-sensitive card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        return type(parameter.default)(
            *[args[field.name] for field in dataclasses.fields(parameter.default)]
        )
    return args[parameter.name]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    spark = build_session(f"lossline {args['job']}")
    try:
        job(
            spark,
            **{
                parameter.name: _resolve_argument(parameter, args)
                for parameter in _get_job_parameters(job)
            },
        ).show()
    except (MissingInputError, MissingColumnsError, NoDataError) as error:
        sys.exit(f"lossline {args['job']}: {error}")
