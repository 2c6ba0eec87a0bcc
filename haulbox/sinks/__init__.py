"""Output tables of the jobs: the outbox of drafts and the exceptions."""
