-- uses: deal_scores
SELECT *,
       isodow(departure_date) AS departure_weekday,
       list_max([edge FOR edge IN [0, 7, 14, 30, 60, 120] IF edge <= days_to_departure])::BIGINT
           AS lead_from_days
FROM deal_scores
