"""Start the daily region report: ``spark-submit region_report.py GPS METER DATE OUT``."""

from tripflow.plans.report import main

if __name__ == "__main__":
    main()
