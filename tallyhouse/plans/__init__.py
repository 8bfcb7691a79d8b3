"""Load plans: jobs that update warehouse tables. All are safe to rerun or resume if interrupted."""
