WITH claims AS (
  SELECT member_id, CAST(service_from AS DATE) AS a, CAST(service_to AS DATE) AS b, coalesce(total_charge, 0) AS charge, claim_id
  FROM latest_claim_headers
  WHERE claim_type = 'institutional' AND place_of_service = '21' AND claim_status IS DISTINCT FROM 'Voided'
    AND member_id IS NOT NULL AND CAST(service_from AS DATE) <= CAST(service_to AS DATE)),
-- A day begins a stay if it is a claim's first one and no claim of the member runs on into it from the day before.
starts AS (
  SELECT DISTINCT member_id, a FROM claims c
  WHERE NOT EXISTS (SELECT 1 FROM claims o WHERE o.member_id = c.member_id AND o.a < c.a AND o.b >= c.a)),
stays AS (
  SELECT member_id, (SELECT max(s.a) FROM starts s WHERE s.member_id = c.member_id AND s.a <= c.a) AS admitted_on, b, charge
  FROM claims c),
summed AS (
  SELECT member_id, admitted_on, max(b) AS discharged_on, count(*) AS claims, CAST(sum(charge) AS DECIMAL(38,2)) AS total_charge
  FROM stays GROUP BY 1, 2),
following AS (
  SELECT *, (SELECT min(n.a) FROM starts n WHERE n.member_id = s.member_id AND n.a > s.admitted_on) AS next_admitted_on FROM summed s)
SELECT member_id, admitted_on, discharged_on, claims, total_charge, next_admitted_on,
       CAST(next_admitted_on - discharged_on AS INTEGER) AS days_to_next,
       coalesce(next_admitted_on - discharged_on <= 30, FALSE) AS readmitted_30d
FROM following
