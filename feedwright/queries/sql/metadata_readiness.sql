SELECT * FROM readiness
