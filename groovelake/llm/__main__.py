"""Run a corpus job from the command line, using the standard job options."""

import sys

from groovelake.cli import main
from groovelake.llm import jobs

JOBS = (
    jobs.archived_captures,
    jobs.url_verdicts,
    jobs.document_languages,
    jobs.document_quality,
    jobs.document_likelihoods,
    jobs.simhash_groups,
    jobs.embedding_groups,
    jobs.benchmark_contamination,
    jobs.secret_findings,
    jobs.token_digests,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
