-- The 21 segments, by their codes in a ranking file and by their labels.
SELECT gender, gender_label,
    unnest(['', '10', '20', '30', '40', '50', '60']) AS age,
    unnest(['전체 연령', '10대', '20대', '30대', '40대', '50대', '60대+']) AS age_label
FROM (VALUES ('MF', '남녀 전체'), ('M', '남성'), ('F', '여성')) AS genders(gender, gender_label)
