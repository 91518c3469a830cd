SELECT *, count(*) AS copies, (sum(importe) - max(importe))::DECIMAL(28, 2) AS excess_amount
FROM comisiondetallenuevo
GROUP BY ALL
HAVING count(*) > 1
