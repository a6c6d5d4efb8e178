SELECT *, avg(trips) OVER () AS top_mean_trips FROM top
