"""Run the batch job: ``python -m orderlake --config job.json``, or ``--input`` and ``--output``.

On a cluster, ``spark-submit`` a script that calls :func:`main` with the same options.

The JSON configuration has the shape ``{"paths": {"input_folder", "output_folder",
"bronze_layer", "silver_layer", "gold_layer"}, "files": [...],
"partition_columns": [...], "input_format": "parquet" | "csv"}``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from orderlake.plans.pipeline import PipelineConfig, run_pipeline


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description="Build bronze, silver and the sales table.")
    parser.add_argument("--config", help="JSON configuration file")
    parser.add_argument("--input", help="folder holding the raw tables")
    parser.add_argument("--output", help="folder for the three layers")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    if args.config:
        with open(args.config, encoding="utf-8") as fh:
            config = PipelineConfig.from_mapping(json.load(fh))
    elif args.input and args.output:
        config = PipelineConfig(input_folder=args.input, output_folder=args.output, input_format=args.format)
        if args.format == "csv":
            config.files = [f.replace(".parquet", ".csv") for f in config.files]
    else:
        parser.error("give --config, or --input and --output")
    spark = SparkSession.builder.appName("orderlake-build").getOrCreate()
    result = run_pipeline(spark, config)
    print(json.dumps({"bronze": result.bronze, "silver": result.silver, "gold": result.gold}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
