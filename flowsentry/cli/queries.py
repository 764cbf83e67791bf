"""The ``query`` and ``list`` commands for the built-in queries."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from flowsentry.queries.catalog import QUERIES
from flowsentry.session import build_session


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    query_parser = add_parser(
        "query", help="run one ready-made query on a folder of tables"
    )
    query_parser.set_defaults(carry_out=_run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see 'flowsentry list'"
    )
    query_parser.add_argument("--data", required=True, help="the folder of tables")
    query_parser.add_argument(
        "--output", help="where a query that writes files puts them"
    )
    query_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )

    list_parser = add_parser("list", help="name and describe the ready-made queries")
    list_parser.set_defaults(carry_out=_list_queries)


def _run_query(options: Namespace) -> None:
    query = QUERIES[options.name]
    output_kwargs = {"output_dir": options.output} if options.output else {}
    if output_kwargs and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} writes no files; --save stores its result")
    result = query(build_session(options.master), options.data, **output_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show)


def _list_queries(_options: Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")
