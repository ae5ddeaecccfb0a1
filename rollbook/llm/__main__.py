import rollbook.llm.jobs
from rollbook.catalog import discover_jobs
from rollbook.cli import main

if __name__ == "__main__":
    main(offered=discover_jobs([rollbook.llm.jobs]))
