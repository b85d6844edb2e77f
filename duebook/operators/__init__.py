"""DataFrame building blocks shared by the load jobs and the reports."""
