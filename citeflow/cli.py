"""The command line: one subcommand per job. Run it with ``python -m citeflow`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from citeflow.analytics import (
    authors,
    headings,
    institutions,
    literature,
    quality,
    sketches,
    trials,
)
from citeflow.analytics.disambiguation import disambiguate_authors
from citeflow.analytics.related import related_citations
from citeflow.operators.corpus import Corpus
from citeflow.operators.lookup import lookup, lookup_abstracts
from citeflow.operators.versions import resolve_versions
from citeflow.plans.abstract_index import (
    AbstractIndex,
    load_abstracts,
    upsert_abstracts,
)
from citeflow.plans.compact import compact_staging
from citeflow.plans.extract import extract_sections
from citeflow.plans.merge import MergedSnapshot
from citeflow.plans.publish import Deployment
from citeflow.plans.publish_merged import MergedDeployment
from citeflow.plans.refresh import daily_refresh
from citeflow.plans.serving import find_rows, index_snapshot, serve_lookups
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.session import create_session, create_local_df
from citeflow.sources.deletions import read_deleted_pmids
from citeflow.sources.feed import RELEASE_GLOB, get_file_metadata
from citeflow.storage.outputs import (
    compact_batches,
    get_current_path,
    replace_version_list,
)
from citeflow.storage.snapshots import ReadableSnapshot
from citeflow.storage.staging import ParquetStaging, Staging, TextStaging
from citeflow.streaming.feed import stream_abstract_index, stream_extract_sections
from citeflow.streaming.mirror import stream_mirror
from citeflow.streaming.progress import build_batch_report, recording_batches
from citeflow.streaming.runner import Schedule

# The exit status of a job whose snapshot was built or merged, but not published.
EXIT_REJECTED = 3

_STAGING_FORMATS = ("parquet", "text")
_QUERY_PACKAGES = ("sources", "operators", "plans", "analytics", "learning")

# The analyses that need nothing but staging and the deletion list.
_ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        literature.journal_year_counts,
        literature.field_completeness,
        literature.publication_type_trends,
        literature.databank_usage,
        quality.repeated_citations,
        quality.shared_identifiers,
        quality.duplicate_citation_clusters,
        trials.trial_publications,
        trials.trial_families,
        headings.heading_trends,
        headings.journal_major_topics,
        headings.heading_cooccurrence,
        headings.frequent_heading_sets,
        related_citations,
        authors.author_profiles,
        authors.affiliation_spells,
        authors.coauthor_pairs,
        disambiguate_authors,
        institutions.resolve_institutions,
        institutions.institution_output,
        sketches.approx_authors_per_journal,
        sketches.approx_abstract_lengths,
    )
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The queries over a folder of tables, by name."""
    modules = [
        import_module(f"citeflow.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_staging(spark: SparkSession, args: argparse.Namespace) -> Staging:
    if args.format == "text":
        return TextStaging(spark, args.staging)
    return ParquetStaging(spark, args.staging, getattr(args, "buckets", None))


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.progress, args.interval, settle_seconds=args.settle_seconds)


def _merged(spark: SparkSession, folder: str) -> MergedDeployment:
    if not (merged := MergedSnapshot(spark, folder)).layers():
        raise FileNotFoundError(f"nothing has been merged into {folder}")
    return MergedDeployment(merged)


def _open_served_snapshot(
    spark: SparkSession, args: argparse.Namespace
) -> ReadableSnapshot:
    return (
        Deployment(spark, args.published)
        if args.published
        else _merged(spark, args.merged)
    ).deployed()


def _publish_merged(stored: MergedSnapshot) -> int:
    verdict = MergedDeployment(stored).publish()
    return EXIT_REJECTED if verdict and not verdict.published else 0


def _read_indexed_abstracts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not (index := AbstractIndex(spark, args.index)).layers():
        raise FileNotFoundError(f"no abstracts have been written to {args.index}")
    return index.abstracts()


def _write_or_show(
    result: DataFrame, args: argparse.Namespace, truncate: int | bool = 60
) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=truncate)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stage new files, rebuild the snapshot and publish it if its size is plausible."""
    locations = args.feed, args.deleted, _open_staging(spark, args), args.published
    verdict = daily_refresh(spark, *locations, args.first_deployment, args.indexed)
    return 0 if verdict.published else EXIT_REJECTED


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the sections of the given XML files that are not staged yet."""
    for file, outcome in extract_sections(
        get_file_metadata(spark, args.files), _open_staging(spark, args)
    ).items():
        print(outcome, file.path, sep="\t")


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the feed's files as they land."""
    stream_extract_sections(
        args.feed, _open_staging(spark, args), _build_schedule(args)
    ).awaitTermination()


def _follow_mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the feed's files as they land, and keep a merged snapshot current with them and the deletion list."""
    targets = _open_staging(spark, args), MergedSnapshot(spark, args.snapshot)
    stream_mirror(
        args.feed, args.deleted, *targets, _build_schedule(args)
    ).awaitTermination()


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current section and archive number of every citation as gzip text, and print where."""
    versions = resolve_versions(
        _open_staging(spark, args).history(), read_deleted_pmids(spark, args.deleted)
    )
    replace_version_list(versions, args.target)
    print(get_current_path(spark, args.target))


def _abstracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the abstracts of the feed over the abstract index, going on from where the last run stopped."""
    if args.start_index is None:
        load_abstracts(spark, args.feed, args.index, args.glob)
    else:
        upsert_abstracts(spark, args.feed, args.index, args.start_index, args.glob)


def _follow_abstracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the abstract index current as files land or are replaced."""
    index = AbstractIndex(spark, args.index)
    with recording_batches(index):
        stream_abstract_index(
            args.feed, index, _build_schedule(args), args.glob
        ).awaitTermination()


def _progress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what the abstract index has finished, per file or per batch of its stream."""
    index = AbstractIndex(spark, args.index)
    _write_or_show(
        build_batch_report(index) if args.batches else index.progress(), args
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a merged snapshot up to date with staging and with the whole deletion list, without a rebuild."""
    stored = MergedSnapshot(spark, args.snapshot)
    history = _open_staging(spark, args).history()
    _write_or_show(
        stored.catch_up(history, read_deleted_pmids(spark, args.deleted)), args
    )
    return _publish_merged(stored)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take bad sections out of a merged snapshot, bringing back the versions that they replaced."""
    stored = _merged(spark, args.snapshot).merged
    _write_or_show(
        stored.roll_back(_open_staging(spark, args).history(), *args.sections), args
    )
    return _publish_merged(stored)


def _withheld(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the changes of a merged snapshot that its size check keeps from readers."""
    _write_or_show(_merged(spark, args.snapshot).withheld_changes(), args)


def _accept(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the last snapshot that was built, although its size was rejected."""
    print(Deployment(spark, args.published).accept(args.indexed))


def _accept_merged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a merged snapshot whatever its size, and from now on check every change against the published size."""
    print(_merged(spark, args.snapshot).accept())


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lookup indexes that the published snapshot lacks."""
    index_snapshot(Deployment(spark, args.published).deployed())


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of requests, with key_kind and key_value, from a published or merged snapshot."""
    _write_or_show(
        serve_lookups(
            _open_served_snapshot(spark, args), spark.read.parquet(args.requests)
        ),
        args,
    )


def _compact_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the batches of a stopped monitor as one sorted folder."""
    compact_batches(spark, args.folder)


def _abstract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the abstracts of some pmids in the abstract index."""
    _write_or_show(
        lookup(_read_indexed_abstracts(spark, args), "pmid", args.pmids),
        args,
        truncate=False,
    )


def _answer_abstracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the pmid requests in a table of request_id, key_kind and key_value from the abstract index."""
    _write_or_show(
        lookup_abstracts(
            _read_indexed_abstracts(spark, args), spark.read.parquet(args.requests)
        ),
        args,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy staging to a new Parquet staging folder, without superseded versions."""
    target = ParquetStaging(spark, args.target, args.target_buckets)
    _write_or_show(compact_staging(_open_staging(spark, args).history(), target), args)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the rows of a published or merged table by the values of one column."""
    keys = create_local_df(spark, zip(args.keys), "key string")
    _write_or_show(
        find_rows(_open_served_snapshot(spark, args), args.table, args.column, keys),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the published or merged tables info, acc, mesh, ids and type."""
    _open_served_snapshot(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis on the current citations in staging."""
    corpus = Corpus.resolve(
        _open_staging(spark, args).history(), read_deleted_pmids(spark, args.deleted)
    )
    _write_or_show(_ANALYSES[args.name](corpus), args)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that nothing uses any more, for a retention job. Run it while no job is writing."""
    stores = {
        Deployment: args.published,
        _merged: args.merged,
        ParquetStaging: args.staging,
        AbstractIndex: args.index,
    }
    for store, folder in stores.items():
        for path in store(spark, folder).unused_folders() if folder else ():
            print(path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    _write_or_show(named_queries()[args.name](spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(10)]
    (
        feed,
        deleted,
        staging,
        buckets,
        published,
        served,
        requests,
        index,
        stream,
        result,
    ) = shared
    feed.add_argument(
        "--feed", required=True, help="the folder that holds baseline and updatefiles"
    )
    deleted.add_argument(
        "--deleted", required=True, help="the deletion list, one pmid per line"
    )
    staging.add_argument("--staging", required=True, help="the staging folder")
    staging.add_argument(
        "--format",
        choices=_STAGING_FORMATS,
        default="parquet",
        help="the format of staging",
    )
    buckets.add_argument(
        "--buckets",
        type=int,
        help="from now on, stage Parquet in this many buckets by pmid",
    )
    index.add_argument(
        "--index", required=True, help="the folder of the abstract index"
    )
    stream.add_argument(
        "--progress", required=True, help="the checkpoint folder of the stream"
    )
    stream.add_argument(
        "--interval",
        help='keep running, looking for files this often, such as "10 minutes"',
    )
    stream.add_argument(
        "--settle-seconds",
        type=float,
        default=0,
        help="read a file once it is unchanged this long",
    )
    published.add_argument(
        "--published",
        required=True,
        help="the folder of the snapshots that readers use",
    )
    either = served.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--published", help="the folder of the snapshots that readers use"
    )
    either.add_argument("--merged", help="the folder of a merged snapshot")
    requests.add_argument(
        "--requests", required=True, help="a Parquet table of requests"
    )
    result.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--show", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="citeflow", description="Keep and query a mirror of a citation feed."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__[1:].replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        command.set_defaults(run=run)
        return command

    refresh = add(_refresh, feed, deleted, staging, buckets, published)
    refresh.add_argument(
        "--first-deployment",
        action="store_true",
        help="publish although nothing is deployed yet",
    )
    for command in (refresh, add(_accept, published)):
        command.add_argument(
            "--indexed",
            action="store_true",
            help="publish with indexes for all kinds of lookup",
        )

    add(_extract, staging, buckets).add_argument("files", nargs="+")
    add(_follow, feed, staging, buckets, stream)
    add(_versions, deleted, staging).add_argument(
        "--target", required=True, help="the folder of the version list"
    )

    merging = add(_merge, deleted, staging, result), add(
        _follow_mirror, feed, deleted, staging, stream
    )
    roll_back = add(_roll_back, staging, result)
    roll_back.add_argument("sections", nargs="+", type=int)
    for command in (*merging, roll_back, add(_withheld, result), add(_accept_merged)):
        command.add_argument(
            "--snapshot", required=True, help="the merged snapshot's folder"
        )

    load = add(_abstracts, feed, index)
    load.add_argument(
        "--start-index",
        type=int,
        help="ignore the stored progress, and pass over this many releases",
    )
    for command in (load, add(_follow_abstracts, feed, index, stream)):
        command.add_argument(
            "--glob", default=RELEASE_GLOB, help="the names of the feed's releases"
        )

    add(_abstract, index, result).add_argument("pmids", nargs="+", type=int)
    add(_progress, index, result).add_argument(
        "--batches", action="store_true", help="one row per batch"
    )

    command = add(_compact, staging, result)
    command.add_argument("--target", required=True, help="the new staging folder")
    command.add_argument(
        "--target-buckets", type=int, help="write the copy in this many buckets by pmid"
    )

    add(_compact_batches).add_argument("folder")
    add(_index, published)
    add(_answer, served, requests, result)
    add(_answer_abstracts, index, requests, result)

    command = add(_lookup, served, result)
    command.add_argument("table", choices=SNAPSHOT_SCHEMAS)
    command.add_argument("column")
    command.add_argument("keys", nargs="+")

    add(_sql, served, result).add_argument("statement")

    command = add(_analyze, deleted, staging, result)
    command.add_argument(
        "name", choices=_ANALYSES, metavar="name", help="one of: %(choices)s"
    )

    command = add(_unused)
    command.add_argument(
        "--published",
        help="a publishing folder; its last two published snapshots are kept",
    )
    command.add_argument(
        "--merged",
        help="a merged snapshot's folder; its last two published states are kept",
    )
    command.add_argument("--staging", help="a Parquet staging folder")
    command.add_argument("--index", help="the folder of an abstract index")

    command = add(_query, result)
    command.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and give its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citeflow").setLevel(logging.INFO)
    return args.run(spark or create_session(), args) or 0
