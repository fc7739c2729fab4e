"""Command-line interface: read three CSV tables from a folder and write a validated submission and a report."""

import argparse
from collections.abc import Sequence

from foldwright import EarlyStopping, ModelSizes, Settings, predict_folder
from foldwright.errors import DatasetError, InvalidSubmission
from foldwright.operators.labels import REGRESSION
from foldwright.operators.roles import CLASSIFICATION
from foldwright.operators.thresholds import POLICIES
from foldwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="foldwright", description=__doc__)
    parser.add_argument(
        "input", help="folder that holds train.csv, test.csv and sample_submission.csv"
    )
    parser.add_argument("output", help="folder for the submission and the run report")
    parser.add_argument(
        "--mode",
        default=Settings.mode,
        help="safe or fast; anything else means standard",
    )
    parser.add_argument(
        "--threshold-policy", choices=POLICIES, default=Settings.threshold_policy
    )
    parser.add_argument(
        "--time-budget", type=float, default=Settings.time_budget, metavar="SECONDS"
    )
    parser.add_argument(
        "--task",
        choices=(CLASSIFICATION, REGRESSION),
        help="override the inferred task",
    )
    parser.add_argument(
        "--sizes",
        type=ModelSizes.parse,
        default="",
        help="smaller models, like trees=50,rounds=80",
    )
    parser.add_argument(
        "--parts", action="store_true", help="leave the submission as a folder of parts"
    )
    parser.add_argument(
        "--stop-early", action="store_true", help="end boosting once it stops improving"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep finished recipes in the output, and reuse them",
    )
    args = parser.parse_args(argv)

    settings = Settings(
        mode=args.mode,
        threshold_policy=args.threshold_policy,
        time_budget=args.time_budget,
        task=args.task,
        sizes=args.sizes,
        single_file=not args.parts,
        early_stopping=EarlyStopping() if args.stop_early else None,
        resumable=args.resume,
    )
    try:
        report = predict_folder(
            build_session(), args.input, args.output, settings
        ).report
    except (DatasetError, InvalidSubmission) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    print(report.headline)


if __name__ == "__main__":
    main()
