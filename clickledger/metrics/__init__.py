"""The three core metrics: active users, product totals and session totals."""
