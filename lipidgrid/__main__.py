"""Command line: quantify instrument CSV exports into matrix files.

    python -m lipidgrid --peaks run1.csv run2.csv --curves curves.csv \
        --standard-size 2 --out /data/out
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lipidgrid.plans.export import export_csv_files, read_quarantine


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="lipidgrid", description=__doc__.splitlines()[0])
    p.add_argument("--peaks", nargs="+", required=True, help="peak export CSV files or folders")
    p.add_argument("--curves", required=True, help="calibration curve CSV file")
    p.add_argument("--standard-size", type=float, required=True,
                   help="portions of internal-standard mix spiked into each sample")
    p.add_argument("--out", required=True, help="output folder (files/, manifest/, quarantine/)")
    p.add_argument("--suffix", action="append", default=[], metavar="STANDARD=NAME",
                   help="rename a file suffix, e.g. _matrix=_final (repeatable)")
    args = p.parse_args(argv)
    names = dict(s.split("=", 1) for s in args.suffix)
    spark = SparkSession.builder.appName("lipidgrid").getOrCreate()
    rows = export_csv_files(spark, args.peaks, args.curves, args.standard_size, args.out, names).collect()
    for r in sorted(rows, key=lambda r: (r["export_id"], r["suffix"])):
        print(f"wrote {r['output_name']}: {r['compounds']} compounds x {r['samples']} samples")
    for r in read_quarantine(spark, f"{args.out}/quarantine").orderBy("file_path").collect():
        print(f"rejected {r['file_path']}: {r['reason']}")


if __name__ == "__main__":
    main()
