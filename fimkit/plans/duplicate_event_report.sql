-- Event numbers carried by more than one row, and whether all those rows are identical.
SELECT event_id, count(*)::BIGINT AS copies,
       count(DISTINCT (run_id, recorded_at, label, f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20, f21, f22, f23, f24, f25, f26, f27)) = 1 AS identical
FROM collisions GROUP BY event_id HAVING count(*) > 1
