"""One job per query, each taking the session and the folder of tables."""
