"""Additional names used only for person detection. Adding a name here does not affect the surrogate pools.

Names that are usually common words, such as May or Hall, are omitted and detected through the other part of the name.
"""

DETECTED_GIVEN_NAMES = {
    "female": (
        "Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alexis Alicia Alison Allison Alyssa "
        "Amanda Amelia Amélie Amina Amy Ana Ananya Andrea Angela Angelika Anita Anja Anjali Ann Anne Annette Annie "
        "Antonia Ashley Astrid Audrey Aurélie Ava Ayşe Beatrice Beatriz Becky Beth Bethany Betty Beverly Bianca Birgit "
        "Bonnie Brenda Brianna Brigitte Brittany Caitlin Camila Carla Carol Caroline Carolyn Carrie Cassandra Catalina "
        "Catherine Cathy Cecilia Céline Chantal Charlotte Cheryl Chiara Chloe Chloé Christina Christine Cindy Clara "
        "Claudia Colleen Connie Courtney Cristina Cynthia Dana Daniela Danielle Debbie Deborah Debra Deepa Denise "
        "Diana Diane Dolores Donna Doris Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elke Ella Ellen "
        "Élodie Emilia Émilie Erica Erika Erin Esther Eva Evelyn Fatima Fernanda Fiona Frances Francesca Françoise "
        "Franziska Gabriela Gabriele Gail Gina Giovanna Gisela Giulia Gloria Greta Hanna Hannah Heather Heidi Heike "
        "Helen Helena Hélène Helga Holly Inés Ingrid Irene Irina Isabella Isabelle Jacqueline Janet Janice Jasmine "
        "Jeanne Jenna Jenny Jessica Jill Joan Joanna Joanne Johanna Josefa Josephine Joyce Juana Judith Judy Julie "
        "Juliette Karen Karin Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katrin Kayla Kelly "
        "Kerstin Kimberly Kristen Kristin Lakshmi Lauren Laurie Layla Léa Leah Leila Lena Leslie Lillian Lily Lindsay "
        "Lisa Lois Lori Louise Lucia Lucie Lucy Luisa Lydia Lynn Madeleine Manon Manuela Margaret Margarita María "
        "Mariam Mariana Marianne Marilyn Marina Marion Marta Martha Martina Martine Mathilde Maureen Maya Megan Mei "
        "Melanie Melinda Melissa Mia Michele Michelle Mildred Miriam Molly Monica Monique Nadia Nadine Nancy Naomi "
        "Natalia Natalie Natasha Nathalie Neha Nicole Nina Nora Norma Olga Pamela Paola Paula Pauline Peggy Petra "
        "Phyllis Pilar Pooja Priya Rachel Raquel Rebecca Regina Renate Renee Rita Roberta Rosa Ruth Sabine Sabrina "
        "Sally Samantha Sandra Sandrine Sara Shannon Sharon Sheila Shirley Silvia Simone Sofia Sofía Sonia Sophia "
        "Stacy Stefanie Stella Stephanie Stéphanie Susanne Suzanne Sylvia Sylvie Tamara Tammy Tanja Tanya Tara Tatiana "
        "Teresa Theresa Tiffany Tina Tracy Ursula Valentina Valeria Valerie Valérie Vanessa Vera Veronica Véronique "
        "Victoria Vivian Wanda Wendy Yasmin Yolanda Yuki Yvonne Zainab Zeynep Zoe Александра Алина Анастасия Валентина "
        "Вера Виктория Галина Дарья Ксения Лариса Людмила Марина Нина Оксана Полина Светлана София Юлия Αγγελική "
        "Αναστασία Άννα Δήμητρα Ευαγγελία Ιωάννα Κατερίνα Χριστίνα"
    ),
    "male": (
        "Aaron Abdul Abdullah Abraham Adam Adrian Ahmad Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex "
        "Alexander Alexandre Alfonso Alfred Ali Allen Álvaro Amir Amit Anders André Andreas Andrei Andrés Andrzej Andy "
        "Anil Anthony Antoine Anton Arjun Arnold Arthur Barry Ben Benjamin Bernard Bernd Billy Bob Bobby Boris Brad "
        "Bradley Brandon Brendan Brett Brian Bruce Bruno Bryan Caleb Calvin Cameron Carl Carlo Charlie Chris Christian "
        "Christoph Christophe Christopher Clarence Cody Colin Connor Craig Curtis Dan Danny Darren Dave Denis Dennis "
        "Derek Didier Diego Dieter Dirk Dmitri Dominic Donald Douglas Duncan Dustin Dylan Eddie Edgar Eduardo Edward "
        "Edwin Elijah Emilio Emmanuel Enrique Eric Éric Erik Ernest Ethan Étienne Eugene Evan Fabian Fabio Federico "
        "Felipe Felix Fernando Florian Francesco Francis Francisco Frank Franz Fred Frédéric Frederick Friedrich "
        "Gabriel Gary Gavin Geoffrey Georg Gerald Gérard Gerhard Giorgio Giovanni Giuseppe Glenn Gordon Graham Greg "
        "Gregory Guillaume Guillermo Günter Gustavo Harold Harry Hassan Hector Heinrich Heinz Helmut Henri Henry "
        "Herbert Hiroshi Horst Howard Hugh Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jaime "
        "Jake Jared Jason Javier Jean Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse Jim Jimmy Joachim João Joe Joel "
        "Johann Johannes Johnny Jon Jonas Jonathan Jörg Jorge Jose José Josef Josh Joshua Julian Julien Julio Jürgen "
        "Justin Karl Keith Ken Kenji Kenneth Kevin Khalid Krzysztof Kurt Kwame Kyle Larry Lars Laurent Lawrence Leo "
        "Leon Leonard Leonardo Liam Logan Lorenzo Louis Luca Lucas Luigi Lukas Luke Mahmoud Malcolm Manfred Manuel "
        "Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Marvin Mateo Mathieu Matt Matteo Matthias Maurice "
        "Maximilian Mehmet Michel Mike Mohamed Mohammad Mohammed Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nick "
        "Nicolas Nigel Nikolai Noah Norman Oliver Olivier Omar Oscar Otto Owen Pablo Paolo Pascal Patrick Paulo Pavel "
        "Pedro Philip Philipp Philippe Phillip Piotr Rafael Rahul Rainer Raj Rajesh Ralf Ralph Ramón Randy Raúl Ravi "
        "Raymond René Ricardo Rick Roberto Rodney Rodrigo Roger Roland Rolf Ronald Roy Rubén Russell Ryan Sam Samuel "
        "Sanjay Scott Sean Sebastian Sébastien Sergei Sergio Seth Shane Shawn Simon Stanley Stefan Stefano Stéphane "
        "Stephen Steve Steven Stuart Sunil Suresh Sven Takashi Ted Terry Theodore Thierry Tim Timothy Tobias Todd Tom "
        "Tomás Tomasz Tommy Tony Travis Trevor Tyler Ulrich Uwe Vicente Victor Vijay Vikram Vincent Vladimir Walter "
        "Warren Wayne Wei Werner Wesley Wilhelm Willie Wolfgang Xavier Yusuf Yves Zachary Анатолий Антон Артём Борис "
        "Вадим Валерий Василий Виктор Владимир Денис Евгений Игорь Илья Кирилл Константин Максим Никита Олег Павел "
        "Пётр Юрий Αθανάσιος Αλέξανδρος Ανδρέας Βασίλειος Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης "
        "Χρήστος"
    ),
}

DETECTED_FAMILY_NAMES = (
    "Adams Ahmed Alexander Ali Allen Alonso Alvarez Álvarez Andersen Anderson Andersson Andrews Armstrong Arnold "
    "Bailey Barnes Bauer Bennett Bertrand Bianchi Bonnet Boyd Bradley Braun Bryant Burke Butler Campbell Carroll "
    "Carter Castillo Castro Chan Chang Chapman Chavez Chen Choi Clarke Cohen Cole Coleman Collins Cooper Costa Cox "
    "Crawford Cunningham Daniels Davies Delgado Diaz Díaz Dixon Doe Domínguez Duncan Dunn Dupont Durand Edwards "
    "Elliott Ellis Esposito Ferguson Fernandez Fernández Ferreira Fisher Flores Foster Fournier Freeman Garcia Gardner "
    "Garnier Gibson Girard Gomez Gómez Gonzales Gonzalez González Gordon Graham Greene Griffin Gupta Gutierrez "
    "Gutiérrez Hamilton Hansen Harper Harris Harrison Hartmann Hassan Hawkins Hayes Henderson Hernandez Hernández "
    "Herrera Hicks Hoffman Hofmann Holmes Howard Huang Huber Hughes Hussain Ito Ivanov Jackson Jacobs James Jansen "
    "Jenkins Jensen Jimenez Jiménez Johansson Johnston Jones Kaya Kelly Kennedy Khan Kim Klein Kobayashi Koch Köhler "
    "Kowalski Krause Krüger Kumar Lambert Lange Larsen Larson Lee Lefebvre Lehmann Leroy Lewis Li Lin Liu Lopez Lynch "
    "MacDonald Maier Marshall Martín Martinez Martínez Mason Matthews Mayer McCarthy McDonald Medina Meier Mendoza "
    "Mercier Meyer Mitchell Moore Morales Moreno Morgan Morris Morrison Mueller Müller Muñoz Murphy Murray Myers "
    "Nakamura Navarro Nelson Neumann Nguyen Nichols Nielsen Novak Nowak O'Brien O'Connor O'Neill Okafor Oliveira Olson "
    "Ortega Ortiz Owens Palmer Parker Patel Patterson Payne Pereira Perez Pérez Perkins Perry Peters Peterson Petrov "
    "Pham Phillips Powell Rahman Ramirez Ramírez Ramos Reddy Reid Reyes Reynolds Ricci Richards Richardson "
    "Richter Riley Rivera Roberts Robertson Robinson Rodrigues Rodriguez Rodríguez Rogers Romano Ross Rousseau Roux "
    "Ruiz Russell Russo Ryan Sanchez Sánchez Sanders Santos Sato Schäfer Schmid Schmitt Schmitz Schneider Schröder "
    "Schultz Schulz Schulze Schwarz Scott Serrano Shah Sharma Shaw Silva Simmons Simpson Singh Snyder Soto Sousa Souza "
    "Spencer Stephens Stevens Stewart Suárez Sullivan Suzuki Takahashi Tanaka Thomas Thompson Tran Tucker Turner "
    "Vargas Vasquez Vázquez Wallace Walsh Wang Watanabe Watkins Watson Webb Weber Wheeler Williams Williamson Willis "
    "Wong Wright Wu Xu Yamamoto Yang Yılmaz Zhang Zhao Zhou Zimmermann Васильев Васильева Кузнецов Кузнецова Лебедев "
    "Лебедева Михайлов Михайлова Морозов Морозова Новиков Новикова Соколов Соколова Фёдоров Фёдорова Γεωργίου "
    "Δημητρίου Νικολάου Οικονόμου Παπαγεωργίου"
)

# Stop words that often appear capitalised before a family name but are not given names.
NOT_GIVEN_NAMES = (
    "About After Also Although An And Are As Ask At Avec Because Before Bei Both But By Call Can Chez Con Contact "
    "Could Dank Das Dear Dem Den Der Des Did Die Does Each Ein Eine El Email En Et Even Every Familie Famille For From "
    "Für Had Hallo Has Have He Hello Her Here Hey Hi His Hola How However If In Is It Its La Las Later Le Les Let Like "
    "Los Maybe Meanwhile Meet Mit My No Not Now Of On Once Only Or Our Par Para Per Perhaps Please Por Pour Professor "
    "President Regards Said Saint San See Senator She Should Since So Some St Tell Than Thank Thanks That The Their "
    "Then There These They This Those Thus To Today Tomorrow Un Una Und Under Une Unlike Until Via Was We Welcome Were "
    "What When Where Which While Who Why With Without Would Yes Yesterday Yet You Your"
)
